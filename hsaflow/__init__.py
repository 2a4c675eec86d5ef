"""hsaflow: health savings account analytics as Spark DataFrame jobs.

Feeds of members, covered persons, claims, procedure lines and account
movements are typed, joined and loaded into keyed tables; reports count
visits, compare account flow with medical spend, rank procedures and flag
yearly contribution trends; a feature job describes how regularly each
member deposits, with a label for model training.
"""

__version__ = "0.1.0"
