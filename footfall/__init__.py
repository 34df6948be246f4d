"""Footfall analytics on Spark.

Device sightings at places (Wi-Fi sensor logs or phone GPS pings) become unique-visitor counts at several
time grains, dense minute panels, vector autoregressions fitted per (project, day) panel, influence networks
between places, movement paths, visitor estimates and people-per-path estimates.

Every function takes and returns Spark DataFrames and processes all projects and days in one distributed job.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
