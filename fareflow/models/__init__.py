"""Models trained on tap data, fitted on the cluster with aggregations or MLlib.

Each predictive query takes a cutoff date that splits training from evaluation, and returns actual
values alongside predictions. The default dates suit feeds that end on 5 April 2026.
"""
