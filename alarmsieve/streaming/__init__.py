"""Structured Streaming jobs, built on the same operators as the batch jobs.

Each job streams from one table. The other tables and the model bundle are static as of job start.
If they also change, run the job on a schedule so each run processes the available data and stops.
"""
