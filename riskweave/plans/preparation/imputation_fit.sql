-- Each column's treatment and fill.
SELECT * FROM fills
