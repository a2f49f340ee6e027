-- How many people each amenity can serve in a day; null if its staff or area is unknown.
SELECT category, amenity_id, capacity FROM amenities
