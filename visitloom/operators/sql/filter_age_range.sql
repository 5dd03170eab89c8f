SELECT * FROM profiled_sessions WHERE age BETWEEN 18 AND 45
