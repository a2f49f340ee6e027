-- The box in degrees around the valid zones of each location.
SELECT location_id, zone_count, west, south, east, north FROM boxes
