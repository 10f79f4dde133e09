-- Every house-number row of releases 20260420 and 20261012.
SELECT * FROM address_rows WHERE release IN ('20260420', '20261012')
