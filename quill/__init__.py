"""quill: article classification and text analytics as Spark jobs.

Every operator is a lazy DataFrame-to-DataFrame function; query plans in
``quill.plans`` read the tables from a folder given as an argument.
"""

__version__ = "0.1.0"
