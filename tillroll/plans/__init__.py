"""Multi-stage plans: the medallion batch run and its run log."""
