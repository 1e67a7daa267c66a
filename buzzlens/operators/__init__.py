"""DataFrame -> DataFrame operators of the engagement analytics."""
