WITH {atm_keys}
SELECT * FROM dim_card_type
