SELECT file_id, disposition_code AS disposition, description FROM code_file_records
