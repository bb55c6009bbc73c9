"""The MLlib signal classifier: training data, fitting, evaluation, tuning, run tracking and the model registry.

The label is derived by thresholding RSI, which is also the first feature (target leakage). High accuracy therefore
shows that a model has learnt the labelling rule, not that it predicts prices. See `forecast` for that harder task.
"""
