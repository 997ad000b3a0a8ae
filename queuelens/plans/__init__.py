"""Jobs: each function takes ``(spark, root)``, reads the tables it needs
from ``root`` (``<root>/<table>.parquet``) and returns a DataFrame.

Jobs that also write (archives, CSV reports, quarantines) put their output in
a fresh folder under the session's ``spark.checkpoint.dir`` unless a folder
is given, and return what they wrote, read back.
"""

from __future__ import annotations
