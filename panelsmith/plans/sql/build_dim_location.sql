SELECT * FROM staged_places
