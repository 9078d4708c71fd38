"""cardiolake: analytics over cardiac hospital admission exports, written as Spark jobs.

Raw monthly exports are cleaned into a typed admissions table, modelled into
two star schemas and reporting marts, profiled, tested for significance and
checked by data-quality rules. Every step is a lazy DataFrame transformation,
so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
