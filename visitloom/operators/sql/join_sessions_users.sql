SELECT * FROM profiled_sessions
