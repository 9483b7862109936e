"""Jobs: each function reads the stored tables of a data folder and returns a DataFrame.

They are the entry points a scheduler (or a notebook) calls with a session
and the folder holding the tables; they wire readers to operators and, for
jobs that produce files, write them and read them back.
"""
