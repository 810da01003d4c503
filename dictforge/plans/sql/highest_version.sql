-- Highest dictionary version.
SELECT max(VersionNumber)::INTEGER AS highest_version FROM dict_columns
