"""skytiles: spatial partitioning of sky catalogs on Spark.

Reads detection and object catalogs, fits a grid of blocks to them in
equatorial, true ecliptic or the legacy transformed frame, assigns every row
to a block (copying border rows into neighbouring blocks), splits overloaded
blocks, and writes the result as a block-partitioned dataset with a manifest.
"""

__version__ = "0.1.0"
