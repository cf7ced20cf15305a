WITH
-- include: projected_rows
SELECT * FROM projected_rows WHERE source = 'espn'
