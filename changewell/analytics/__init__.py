"""DataFrame transformations that analyse the stored events and the pipeline itself.

Unless documented otherwise: strings are compared exactly and sorted by code point, dates and hours are
derived from the event timestamp in UTC, and a change counts as human when it is not flagged as a bot change.
"""
