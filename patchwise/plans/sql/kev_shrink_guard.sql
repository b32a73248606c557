-- uses: _kev_verdicts
-- Per catalog version: entries, the stored count before it and whether it shrank too far.
SELECT catalog_version, entries, stored_entries,
       coalesce(entries < 0.95 * stored_entries, false) AS refused
FROM _kev_verdicts
