"""The worked pipelines: trip lakehouse, trip warehouse and racing lakehouse."""
