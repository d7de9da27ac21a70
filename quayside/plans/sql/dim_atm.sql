WITH {atm_keys}
SELECT * FROM dim_atm
