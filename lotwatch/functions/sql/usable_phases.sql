('Completed', 'Functional Review', 'Clinical Review', 'Disposition', 'Verification')
