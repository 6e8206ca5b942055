"""Daily ELT for a catalogue of films and shows, written as Spark DataFrame jobs.

Start with :mod:`reelmart.plans.daily`, which runs the daily pipeline from the supplier's CSV files to tested
fact tables, and :mod:`reelmart.models.lineage`, which declares those tables. :mod:`reelmart.jobs` lists every job.
"""

__version__ = "0.1.0"
