SELECT * FROM $dated_hits WHERE host IS NOT NULL
