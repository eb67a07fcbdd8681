"""Jobs over a data folder: each reads the input tables below ``root`` and
returns a DataFrame (and, where the job has a sink, writes it first)."""
