"""rakeweave: combine separately published cross-tabulations into one detailed table on Spark.

The library profiles and cleans delivered cross-tabs, keeps the current value of every cell,
prepares margins, enumerates the feasible cells, and fits them to every margin by iterative
proportional fitting (raking). Around that core it extracts star-schema dimensions, stages
raw archives and maintains current tables from streams. Everything is a DataFrame-to-DataFrame
function, so the same code runs on a laptop and on a cluster.
"""

from rakeweave.operators.current import current_cells
from rakeweave.operators.margins import Margin, prepare_margin
from rakeweave.operators.rake import RakeResult, rake, rake_step, rake_sweep

__all__ = [
    "Margin",
    "RakeResult",
    "current_cells",
    "prepare_margin",
    "rake",
    "rake_step",
    "rake_sweep",
]
