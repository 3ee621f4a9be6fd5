"""Jobs over a folder of input tables: each takes a session and the folder and returns a DataFrame."""
