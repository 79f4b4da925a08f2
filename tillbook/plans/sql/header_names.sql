SELECT file_name, position, raw_name, column_name FROM header_cells
