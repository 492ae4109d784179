SELECT * FROM landed_contributors
