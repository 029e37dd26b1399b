-- uses: legacy
SELECT * FROM legacy WHERE timestamp_event IS NOT NULL AND wiki IS NOT NULL AND change_type IS NOT NULL
