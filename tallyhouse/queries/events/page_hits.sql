SELECT * FROM $user_hits WHERE host IS NOT NULL AND url IS NOT NULL
