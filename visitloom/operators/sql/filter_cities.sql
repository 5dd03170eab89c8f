SELECT * FROM profiled_sessions WHERE list_has_any(string_split(city, ','), ['Darelmere', 'Mozimere'])
