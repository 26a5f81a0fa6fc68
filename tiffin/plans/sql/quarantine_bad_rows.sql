SELECT file_id, src_line, ds, reasons FROM staged_lines WHERE len(reasons) > 0
