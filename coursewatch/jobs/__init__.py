"""Multi-stage batch jobs that write their results to an output folder.

Stages whose output already exists are skipped, so rerunning an interrupted job resumes it. The
landing zone and the refreshed tables ingest new files incrementally on every run. All other
output folders hold a single run, so use a new folder for new input.
"""
