"""Column expressions for the text, time and record formats of the clickstream tables."""
