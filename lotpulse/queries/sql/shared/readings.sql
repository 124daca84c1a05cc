-- Every stored reading once.
SELECT DISTINCT ON (reading_id) *
FROM ${rows}
