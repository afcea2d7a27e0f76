SELECT row_key, family, qualifier, value, ts FROM profile_cells WHERE family = 'info' AND qualifier IN ('name', 'city')
