-- Merges all canopy tiles into one raster by the pixelwise maximum, and writes it with its grid.
SELECT px, py, height_m, tile_count FROM mosaic
