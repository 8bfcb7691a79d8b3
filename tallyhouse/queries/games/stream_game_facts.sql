SELECT * FROM $game_facts_load
