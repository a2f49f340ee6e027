-- Sorts the establishments, by their current activity code, and the parks into the catalog's categories.
SELECT category, amenity_id, activity_code FROM amenities
