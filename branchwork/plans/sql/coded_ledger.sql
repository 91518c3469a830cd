SELECT *, list_position(['POUT1', 'POUT2', 'POUT3'], upper(codigo))::INTEGER AS generation
FROM comisiondetallenuevo
