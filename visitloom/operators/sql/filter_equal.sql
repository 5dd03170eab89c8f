SELECT * EXCLUDE (visit_length) FROM profiled_sessions WHERE professional = 'teacher' AND sex = 'female'
