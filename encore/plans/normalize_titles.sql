-- Title keys: brackets, then punctuation removed, Unicode white space stripped, full lower-casing.
SELECT track_id, track_name, lower(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(coalesce(track_name, ''), '\([^)]*\)', '', 'g'), '\[[^\]]*\]', '', 'g'), '[^\p{L}\p{N}_\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]', '', 'g'), '^[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+|[\p{Z}\x{09}-\x{0D}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), 'İ', 'i' || chr(775))) AS title_key
FROM track_catalog
