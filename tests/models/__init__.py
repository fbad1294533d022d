"""Brute-force reference implementations of the jobs that share no code with the library."""
