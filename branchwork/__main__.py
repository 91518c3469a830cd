from branchwork.cli import main

main()
