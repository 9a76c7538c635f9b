"""DataFrame operators of the repricing job: selection, line steps, keyed updates."""
