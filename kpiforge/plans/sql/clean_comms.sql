SELECT * FROM clean_comms
