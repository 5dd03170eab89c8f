SELECT * FROM profiled_sessions
WHERE session_id IN (SELECT session FROM actions WHERE list_has_any(string_split(keyword, ','), ['desosi', 'gibumel']))
