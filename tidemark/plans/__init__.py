"""Jobs built from the operators: loads, the daily bronze and silver jobs, the
full refresh, reports, and ``loyalty`` (every job over a folder of exports)."""
