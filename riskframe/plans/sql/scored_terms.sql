-- Per payment and term of the newest model, the feature's value and the payment's score.
FROM $terms_of_all_models WHERE model_id = (SELECT max(model_id) FROM risk_models)
