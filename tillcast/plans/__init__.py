"""The jobs: each takes a session and a data folder, does its work, and returns its main result."""
