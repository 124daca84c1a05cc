-- The enclosing row's value with two decimals, going by its decimal form.
CASE WHEN isfinite(value) THEN round(value::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR END
