-- Roster name of every booking type.
SELECT DISTINCT type, regexp_replace(type, '[^\p{L}\p{N}_]+|_', ' ', 'g') AS class_name FROM appointments
