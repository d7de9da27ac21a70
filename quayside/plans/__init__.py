"""The jobs: pure DataFrame transformations, plus ``run_*`` entry points that read a
root folder of input tables and return the result."""
