SELECT * FROM $scoped_reports WHERE state <> ''
