-- What an order's child lists say about the order as a whole.
SELECT vbeln AS id_documento,
       [p.kunnr FOR p IN vbpa IF p.posnr = '000000' AND p.parvw = 'WE'][1] AS ship_to,
       [p.kunnr FOR p IN vbpa IF p.posnr = '000000' AND p.parvw = 'RE'][1] AS bill_to,
       [t.inco1 FOR t IN vbkd IF t.posnr = '000000'][1] AS incoterm,
       [t.bstkd_e FOR t IN vbkd IF t.posnr = '000000'][1] AS customer_order
FROM vbak
