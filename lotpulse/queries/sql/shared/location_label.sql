-- The enclosing row's place as text.
parking_lot || ', Floor ' || floor || ', Section ' || section
