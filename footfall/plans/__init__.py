"""Run planning and the jobs that read the input tables and compose the operators."""
