-- Analysis-ready scenes: every scene on the thermal grid and in Celsius, null where clouded or unmeasured.
SELECT image_id, px, py, source_px, source_py, qa_clear, temperature_c FROM aligned_pixels
