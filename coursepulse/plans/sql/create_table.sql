SELECT row_key, family, qualifier, value, ts FROM profile_cells
