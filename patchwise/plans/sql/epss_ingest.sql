-- uses: _epss_store
-- Stored daily scores: each day's rows from its latest accepted load.
SELECT * FROM _epss_store
