"""clickpath: clickstream and onboarding-funnel analytics on Apache Spark.

The package turns raw tracking tables (page views, app screens, button
presses, ticket purchases, an account export and referral-link creations)
into a unified event log, repaired sessions, purchase attribution, a
classified user journey and funnel reports.  Every job is a chain of
DataFrame transformations so Catalyst plans it and the cluster runs it.
"""

__version__ = "0.1.0"
