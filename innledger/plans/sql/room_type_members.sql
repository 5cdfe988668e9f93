-- The room type dimension without its keys.
SELECT * EXCLUDE (description) FROM room_types
