-- Writes and returns the zones that no metric can use, each with its reason. With strict, any raises.
SELECT zone_id, location_id, coalesce(fault, 'zero_area') AS reason
FROM shape_faults ANTI JOIN valid_zones USING (zone_id)
