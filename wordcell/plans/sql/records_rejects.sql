-- Registrar records without a usable student number.
SELECT *, CASE WHEN student_no IS NULL THEN 'null_key' ELSE 'empty_key' END AS reason
FROM student_records WHERE student_no IS NULL OR student_no = ''
